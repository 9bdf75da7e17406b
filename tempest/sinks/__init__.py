"""Sinks: payload builders (checkable DataFrames) and idempotent writers.

Each sink is split into a pure payload step - a DataFrame holding exactly
what would be written - and a writer that moves it to the target system in
bulk, per partition, with an injected client. Writers are idempotent under
replay: files are written per batch id with overwrite, documents and rows are
keyed, and hash fields are set rather than incremented.
"""
