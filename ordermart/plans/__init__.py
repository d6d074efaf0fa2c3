"""Retail models composed from the generic operators: staging, history, facts, marts, checks."""
