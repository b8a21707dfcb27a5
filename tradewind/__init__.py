"""tradewind: marketplace analytics on Spark.

Loads the raw exports of an online marketplace (orders, buyers, items,
payments, reviews, products, sellers, category names, locations), checks
their quality, models them as a star schema and computes sales, customer,
delivery, seller, category and geography reports as DataFrame
transformations.
"""

__version__ = "0.1.0"
