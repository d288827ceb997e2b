"""Inputs: tables, text files and folders, generated grids, message topics."""
