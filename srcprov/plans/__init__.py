"""Whole jobs: each function takes (spark, folder of tables) and returns a DataFrame.

Writers for the jobs' stored outputs live beside them (``write_*``).
"""
