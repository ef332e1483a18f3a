"""The retail mart: a star schema built from the pet-shop chain's staging
extracts, the reports answered from it, and the checks run on each load.

Every public job here takes ``(spark, staging_folder)`` and returns a DataFrame.
"""
