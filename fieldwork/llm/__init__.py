"""Preparing text for language-model training: near-duplicate removal, mixing, token files,
toxicity and quality scores, benchmark decontamination, secret and personal-data scans,
repeated passages and conversation formatting."""
