"""tillsight: e-commerce sales and marketing analytics on Apache Spark.

The library prices raw sales lines with tax, monthly coupons and delivery, and
builds the shop's reports on top of the priced lines: customer acquisition and
retention, cohorts, monthly KPIs, discount effects, seasonality, top products,
marketing return on spend, statistical tests and customer segments.

Every operator is a plain ``DataFrame -> DataFrame`` function, so the whole
report is one lazy plan that Catalyst optimises and Spark executes in parallel.
"""

__version__ = "0.1.0"
