"""DataFrame -> DataFrame jobs over ledger tables.

``cleaning``   raw text to typed lines, surrogate keys, latest copies.
``facts``      the monthly fact and the regrouping helper.
``reports``    the six published reports and two more regroupings.
``audits``     row counts, totals reconciliation and data-quality checks.
``trends``     time-series views: shares, year to date, rolling, streaks.
``sketches``   bounded-memory distinct counts and quantiles.
``models``     budget raking, forecasts, risk scores, outliers, segments.
"""
