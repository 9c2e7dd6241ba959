"""Readers: warehouse tables and line streams."""
