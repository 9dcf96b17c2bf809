"""larder: a Spark-native bronze, silver and gold refresh for a food distributor.

Raw deliveries of customers, products, orders and order lines land in an
object-store stage.  The library lands them unchanged (bronze), cleans and
types them (silver), keeps Type 1 customer and product dimensions by hash
comparison (gold), and builds a calendar dimension, an order-line fact and
the reports and checks a data team runs over them.

Every step is a function over DataFrames built from built-in Spark
functions, so Catalyst plans it and whole-stage codegen runs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
