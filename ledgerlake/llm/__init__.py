"""Operators that turn raw text into training data: deduplication, quality
filtering, decontamination, extraction, chat formatting, packing and sharding.

Each module holds one operator that takes and returns DataFrames. ``jobs``
applies the operators to whole tables and returns compact, comparable rows.
"""
