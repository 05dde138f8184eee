"""reviewmart: product-review analytics on Spark.

Raw review and product-listing feeds are cleaned, deduplicated and joined,
labelled with a star-based sentiment and rolled up into per-product and
per-day marts, with data-quality checks, text statistics, incremental and
streaming variants. Every job is a DataFrame / Spark SQL plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
