"""Jobs that build plot-ready tables for chart and map libraries."""
