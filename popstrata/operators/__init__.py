"""Domain-agnostic table operators that take DataFrames and column names and return a DataFrame.
They tolerate data skew: none shuffles an entire group to a single task, regardless of its size.
"""
