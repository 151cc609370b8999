"""Incremental jobs: files taken as they land, with state kept between micro-batches."""
