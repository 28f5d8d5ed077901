"""Corpus preprocessing for language-model training. Nothing else in hazecast depends on this.

Unless noted otherwise, operators take a DataFrame and return all of its rows with extra columns.
An input column with the same name as an output column is overwritten; all others pass through.
"""
