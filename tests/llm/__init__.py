"""Tests for the corpus operators. All texts, sites and labels are synthetic."""
