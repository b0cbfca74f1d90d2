"""Reusable DataFrame building blocks: snapshot choice, balanced joins, neighbouring-period pairs, top-k per group, connected components."""
