"""snaplake: Spark-native lakehouse for data that arrives as periodic CSV releases.

Raw feed files are landed with lineage and an audit (bronze), cleaned and
deduplicated into current and historical tables (silver), modelled as a star
schema with a per-entity scorecard (gold), and reported on.  Hospital quality
reporting is the first application; the operators in ``snaplake.operators``
and ``snaplake.functions`` know nothing about hospitals.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
