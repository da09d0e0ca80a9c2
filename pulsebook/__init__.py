"""pulsebook: clinic analytics on Spark.

Loads the clinic's raw tables under their declared schema, checks every declared rule in
bulk, propagates deletes and key changes through related tables, and computes the billing,
utilisation, pricing, diagnosis and blood-pressure reports as DataFrame plans.
"""

__version__ = "0.1.0"
