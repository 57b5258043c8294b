"""Readers for raw inputs. Each uses an explicit schema rather than schema inference."""
