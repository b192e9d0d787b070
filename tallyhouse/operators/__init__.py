"""DataFrame-to-DataFrame transformations.

Amounts remain exact decimals here, so ties, thresholds and zero checks do not depend on the order in
which rows are summed. ``frames.to_output_types`` casts them to doubles for output.
"""
