"""Models (staging, intermediate, marts), the full build and analytical queries over them."""
