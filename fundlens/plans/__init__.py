"""End-to-end jobs that wire operators together and write their outputs."""
