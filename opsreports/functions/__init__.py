"""Column expressions shared by the reports (dates, ratios, calendars, time zones)."""

from opsreports.functions.exprs import (count_if, date_lit, from_midnight_to_midnight, full_name,
                                        greatest_strict, in_months_of_year, in_years, local_time,
                                        month_start, on_dates, percent_text, ratio4, sum_if,
                                        sundays_between, ten_minute_bucket, tenant_of_code,
                                        tenant_of_company, truncating_div, ts_lit,
                                        working_days_remaining)

__all__ = ["count_if", "date_lit", "from_midnight_to_midnight", "full_name", "greatest_strict",
           "in_months_of_year", "in_years", "local_time", "month_start", "on_dates", "percent_text",
           "ratio4", "sum_if", "sundays_between", "ten_minute_bucket", "tenant_of_code",
           "tenant_of_company", "truncating_div", "ts_lit", "working_days_remaining"]
