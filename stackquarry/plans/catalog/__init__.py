"""Load, explore, validate and maintain the catalog of repositories, programs and testing files."""
