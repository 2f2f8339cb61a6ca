"""Vehicle sales and after-sales analytics on Spark.

Loads the dealer's daily customer-address files, cleans the raw warehouse
tables (prices, birth dates, ticket numbers, current addresses), and builds
sales, service, data-quality and customer reports, all as DataFrame plans.
"""

__version__ = "0.1.0"
