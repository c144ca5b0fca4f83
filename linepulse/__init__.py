"""linepulse: production-line performance analytics on Spark.

Turns machine-state intervals and piece counters of a manufacturing execution
system (MES) into availability, performance, quality and OEE per production
order, enriches orders with packaging master data and product-changeover
features, trains and compares regressors that predict those figures, and
scores and re-sequences whole tables of production plans.

Every operator is a DataFrame-in, DataFrame-out function; nothing is collected
to the Spark driver except model parameters and small summaries.
"""

__version__ = "0.1.0"
