"""Training-data operators: language identification, decontamination, quality
scoring, fingerprints, token files, subword sampling, repeated-passage removal,
licence and secret scans, and near-duplicate classes.

Every operator takes a DataFrame and the names of its id and text columns, reads
only those, and returns its own columns, so further columns of the input, whatever
their names, never clash with a result.
"""
