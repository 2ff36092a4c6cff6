"""Marks the repository root for pytest, so that ``txnwatch`` and the test helpers
import from any working directory."""
