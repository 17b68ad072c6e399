"""Preparing text for language-model training: chat formatting, duplicate and near-duplicate
removal, search, URL rules, personal data, tokenising, packing and toxicity scoring.

The operators are modules of their own; `candor.llm.queries` applies each to its table.
"""
