"""emporium: a Spark-native sales warehouse.

Raw marketplace feeds (orders, items, payments, reviews, customers, sellers,
products, geolocations, category names and CRM contacts) are loaded into
bronze tables, cleaned into silver tables and modelled as a gold star schema
with type 2 history for customers and sellers, surrogate keys, upserts and an
order item fact. Analytics marts and models read the same feeds.

Every job is a DataFrame / Structured Streaming plan; Catalyst chooses the
physical strategy.
"""

__version__ = "0.1.0"
