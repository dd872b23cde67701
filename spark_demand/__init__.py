"""Demand analytics and forecasting on Spark.

The library turns a point-of-sale log (one row per unit sold) into daily
per-item demand series, cuts them into history/horizon windows, scores
multi-quantile forecasts for every item at once, measures their accuracy and
builds week, month, year and weekday reports.  Every operator is a function
from DataFrame to DataFrame, so plans stay lazy and Catalyst sees them whole.

Sub-packages:

* ``sources``   - table readers with explicit schemas, workbook and CSV
  decoding, CSV writers and model tables.
* ``functions`` - column expressions: weekdays, quantile picking and
  interpolation, name canonicalisation.
* ``operators`` - panel building, windows, saved-forecast reports, metrics,
  data quality checks, the empirical and fitted quantile models.
* ``plans``     - runnable jobs over a folder of tables.
* ``streaming`` - the streaming daily demand count.
"""

LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
"""Quantile levels of every forecast, lowest first."""

CONTEXT_DAYS = 30
"""Days of history a forecast window sees."""

PREDICTION_DAYS = 7
"""Days a scoring run forecasts ahead."""

TRAINING_HORIZON_DAYS = 30
"""Days ahead the model is trained to forecast."""
