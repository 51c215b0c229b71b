"""Readers for the landed feeds and the files the jobs exchange."""
