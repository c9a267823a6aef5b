"""shopstar: a Spark warehouse for a marketplace's orders.

Turns nine raw operational tables (orders, lines, payments, reviews,
customers, sellers, products, categories, zip locations) into a staging layer
and a star schema, full or incrementally, with validation, quarantine, a
generated calendar and revenue, delivery and customer reports.  Everything is
DataFrame and Spark SQL work; no row-at-a-time Python runs on the data.
"""

__all__ = ["tables"]
