"""civitas: Spark jobs for yearly non-profit filings.

Reduces filing histories to one clean row per organization, cuts regional
extracts, profiles distributions and trims outliers, prepares features,
trains, tunes and explains regression models, and turns raw contact addresses
into geocoded, map-ready tables.
"""

__version__ = "0.1.0"
