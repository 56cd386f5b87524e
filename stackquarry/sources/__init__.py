"""Readers and writers for declared tables, CSV files, directory trees and published snapshots."""
