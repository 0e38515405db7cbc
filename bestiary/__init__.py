"""Bestiary: a Spark warehouse over a REST catalogue of game creatures.

Data moves through five layers: API logs, landed JSON files, staging, storage and marts.
"""

__version__ = "0.1.0"
