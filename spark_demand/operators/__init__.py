"""DataFrame-to-DataFrame operators of the demand panel, forecasts and reports."""
