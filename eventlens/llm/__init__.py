"""Preparing text for language-model training: near duplicates, line
clean-up, packing, personal data, search, sharding, mixing, language,
token files and repetition rules, each as a DataFrame operator."""
