"""Jobs for meters, wells and the sensor points they reference."""
