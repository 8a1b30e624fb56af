"""Preparation of training text for language models: one module per operator.

Every operator takes and returns DataFrames over whole tables. The modules may use the general
helpers of the library; nothing else in the library imports this subpackage.
"""
