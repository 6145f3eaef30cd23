"""A Bronze / Silver / Gold data lake of territorial population statistics, built on PySpark."""

__version__ = "0.1.0"
