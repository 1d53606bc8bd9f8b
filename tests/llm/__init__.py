"""Tests for the corpus operators. All texts, sites and pages are synthetic."""
