"""Tests for lettermend."""
