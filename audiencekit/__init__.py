"""audiencekit: audience and campaign data jobs on Spark.

The package generates linked consumer-marketing tables from a seed and a few
parameters, loads and cleans raw tables of the same shape, derives viewing
profiles, segments and attribution from event tables, audits the results and
writes them with a layout that suits later filters.  Every job is a DataFrame
plan that Catalyst optimises; nothing is collected to the driver.
"""

__version__ = "0.1.0"
