"""Pure Python, row-by-row JSON parsing used as a reference for validating job output."""

import json
import re
from datetime import UTC, datetime


def parse_json_object(text: str | None) -> dict | None:
    try:
        document = json.loads(text or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_json_value(value, *path: str, kind: type = str):
    """Return the value at `path`, or None if it is missing or not of type `kind`."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def list_typed_paths(value, path: str = "") -> list[tuple[str, str]]:
    """Return a (path, JSON type) pair for every nested field and array element."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    children = []
    if isinstance(value, dict):
        children = [
            (f"{path}.{key}" if path else key, child) for key, child in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{path}[]", child) for child in value]
    typed_paths = [
        (child_path, type_names.get(type(child), "number"))
        for child_path, child in children
    ]
    return typed_paths + [
        descendant
        for child_path, child in children
        for descendant in list_typed_paths(child, child_path)
    ]


def flatten_instance(instance: dict, account_id: str) -> dict:
    def sanitize(text: str | None) -> str:
        return "".join(
            re.findall(r"[\w *.-]", (text or "").replace(",", " "), re.ASCII)
        )

    try:
        launch_time = datetime.fromisoformat(
            get_json_value(instance, "LaunchTime") or ""
        ).astimezone(UTC)
    except ValueError:
        launch_time = None
    zone = get_json_value(instance, "Placement", "AvailabilityZone")
    tags = [
        tag
        for tag in get_json_value(instance, "Tags", kind=list) or []
        if isinstance(tag, dict)
    ]
    tag_pairs = [
        f"{sanitize(get_json_value(tag, 'Key'))}:{sanitize(get_json_value(tag, 'Value'))}"
        for tag in tags
    ]
    devices = get_json_value(instance, "BlockDeviceMappings", kind=list) or []
    volume_ids = [get_json_value(device, "Ebs", "VolumeId") for device in devices]
    return {
        "instanceid": instance["InstanceId"],
        "accountid": account_id,
        "az": zone,
        "region_code": zone and zone[:-1],
        "instancetype": get_json_value(instance, "InstanceType"),
        "instancelaunchtime": launch_time,
        "ebsbacked": get_json_value(instance, "RootDeviceType") == "ebs",
        "instancetags": " | ".join(tag_pairs),
        "volumeids": " | ".join(
            volume_id for volume_id in volume_ids if volume_id is not None
        ),
    }
