"""Training-data operators: filters, near-duplicate joins, mixing, search and token files.

Each module holds one operator with its own general interface, and beside it
the job that applies the operator to a folder of tables.
"""
