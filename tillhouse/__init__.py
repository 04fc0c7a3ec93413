"""Consolidate the sales exports of several retailers into one star schema, and report on it."""
