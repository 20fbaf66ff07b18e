"""strata: a Spark-native warehouse load for CRM and ERP extracts.

Raw CRM and ERP feeds are loaded into a bronze layer, cleaned into a silver
layer and published as a gold star schema (customer and product dimensions and
a sales fact).  Every step is a DataFrame transformation, so Catalyst plans the
work and the same code runs on a laptop or on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
