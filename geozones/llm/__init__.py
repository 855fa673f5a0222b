"""Training-text preparation: deduplication, quality, privacy, decontamination and packing.

Every module holds one operator over a DataFrame of documents and the named job
that applies it to a folder of tables. Operators take the names of the columns
they use, so extra columns never clash with their own.
"""
