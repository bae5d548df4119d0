"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, packing and export.

Each module implements one DataFrame operator; ``jobs`` applies them to a directory of tables. Nothing else in
``demandcast`` depends on this package.
"""
