"""End-to-end batch jobs that read a source, update the store and publish their outputs."""
