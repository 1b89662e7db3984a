"""faregauge: taxi and rideshare trip-cost comparison on Spark.

The library turns raw trip exports into hourly and monthly totals per route,
stores additive serving counters, folds streamed ride reports into them and
answers the 24-hour price comparison for any route and period.  Every step is
a function from DataFrame to DataFrame, planned by Catalyst; jobs in
``faregauge.plans`` wire them to storage.
"""

__all__ = ["schemas"]
