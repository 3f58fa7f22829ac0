"""tidewater: a Spark warehouse fed by database change records.

The package turns a change-data-capture log of an order-entry database
(customers, products, orders, order items) into a star schema with type-2
dimensions and upserted facts, answers the warehouse reports, and checks data
quality over whole tables. Every job is a DataFrame-in, DataFrame-out
function, so Catalyst plans it and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
