"""Readers and writers: project tables, CSV dialects, generic files, JDBC and model stores."""
