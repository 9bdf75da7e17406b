"""Structured Streaming jobs with durable progress.

Every job takes a checkpoint folder: the source offsets (which files were
read) and any operator state (deduplication, counts) are saved there at each
trigger, so a stopped job resumes where it left off. Outputs are written per
batch id with overwrite, or merged by key, so a batch replayed after a
failure adds nothing twice.
"""
