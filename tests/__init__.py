"""Tests for civicmart."""
