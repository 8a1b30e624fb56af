"""Readers and writers: input tables, snapshot payloads and the lake folders."""
