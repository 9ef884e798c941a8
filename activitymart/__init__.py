"""A PySpark data warehouse that transforms nested social activity exports into a star schema."""

__version__ = "0.1.0"
