"""Incremental versions of the loads and reports.

Each job takes a streaming DataFrame, processes all available input, and returns its stored result.
Call it again to process new input or to resume after an interruption. No watermarks are used, so
late-arriving rows are never dropped.
"""
