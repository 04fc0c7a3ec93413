"""Reports implemented as plain functions that take DataFrames and return a DataFrame.

Each report takes the smallest sufficient gold table, materialized or previewed, and names the parameter after it:
``sales`` is the wide sales table, ``monthly`` is monthly revenue by category, ``stores`` is store performance and
``segments`` is the customer segment summary.
"""
