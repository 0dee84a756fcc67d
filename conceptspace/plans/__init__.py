"""Predefined queries over a folder of forum tables, each a function of ``(spark, folder)``.

Each query reads the raw tables and fits the models it needs. Queries write to the session's
scratch folder; the underlying jobs accept persistent output paths as arguments.
"""
