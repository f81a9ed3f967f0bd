"""Operators: recognizers, scoring, custom rules and named-entity handling."""
