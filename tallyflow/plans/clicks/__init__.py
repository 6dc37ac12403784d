"""Jobs for click messages, the click store and page views."""
