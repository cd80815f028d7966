"""End-to-end jobs: conversion, export, loading, table builds, refreshes and their runners."""
