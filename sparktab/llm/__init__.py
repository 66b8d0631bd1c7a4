"""Training-data operators: search, archives, filters, classifiers, packing and near-duplicates.

Every module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.
"""
