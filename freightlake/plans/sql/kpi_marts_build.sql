SELECT mart, group_key, measure, once_value AS measure_value FROM ${kpi_marts_day_match}
